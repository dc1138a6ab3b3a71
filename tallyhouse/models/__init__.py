"""Machine learning models for segmentation, scoring, forecasting and recommendations."""
