"""Pure transformations that derive each layer from its upstream layer."""
