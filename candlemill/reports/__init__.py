"""Reports over bars, the refined table and the raw layer."""
