"""Jobs that compare, train and explain the forecasting models."""
