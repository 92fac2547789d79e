"""Models trained on warehouse data: customer segmentation, discount effects, cancellation risk and demand forecasts."""
