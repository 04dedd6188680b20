"""Business reports. Each takes a ``Mart`` and returns a DataFrame."""
