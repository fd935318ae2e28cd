"""Peak-audience forecasting: training table, preparation, three regressors, metrics."""
