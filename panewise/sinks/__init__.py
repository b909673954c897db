"""Output sinks and tables that are safe to rewrite after a batch retry or job restart."""
