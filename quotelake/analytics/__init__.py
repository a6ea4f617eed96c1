"""Analytics on the data lake: indicators, market aggregates, portfolios, coin entity resolution and correlations."""
