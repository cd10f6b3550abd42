"""Reports on customers, their spending and the sites that they visit."""
