"""Clean raw customer and order data into typed, consistent tables."""
