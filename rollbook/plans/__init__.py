"""Query plan utilities that keep work distributed across the cluster regardless of data size or skew."""
