"""CPU and memory forecasting: model fitting, storage, reporting and evaluation."""
