"""Models for prices, coins and quotes. Features are window expressions, and training is distributed."""
