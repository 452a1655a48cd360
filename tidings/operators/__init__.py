"""DataFrame -> DataFrame operators. Each takes the columns it uses by name and returns a declared shape."""
