"""Models trained on warehouse data. Each returns its predictions with the columns needed to evaluate them."""
