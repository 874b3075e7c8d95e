"""Models trained on orders and events: segmentation, recommendations and predictions."""
