"""Weather and forecast analytics built on the warehouse layers."""
