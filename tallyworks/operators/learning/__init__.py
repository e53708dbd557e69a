"""Data mining and model fitting. Data stays distributed; only model-sized results are collected to the driver."""
