"""Models trained on the source tables. All training runs on the cluster, without sampling."""
