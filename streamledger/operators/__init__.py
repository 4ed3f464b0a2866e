"""DataFrame operators: decode, validate, route, count and publish."""
