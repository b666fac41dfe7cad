"""Models of hourly means: forecasting, imputation, calibration, similarity, source apportionment."""
