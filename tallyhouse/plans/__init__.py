"""End-to-end jobs. Each module's ``run`` reads a feed, writes its outputs and returns its main result."""
