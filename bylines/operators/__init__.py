"""DataFrame-to-DataFrame operators over article and fact tables."""
