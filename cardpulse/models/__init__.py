"""MLlib training and inference: churn risk prediction and validation, stress forecasting and client clustering."""
