"""Lake pipeline jobs: landing raw data, loading silver, applying corrections, building gold and serving requests."""
