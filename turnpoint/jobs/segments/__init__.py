"""Jobs that cluster similar ZIPs into segments and evaluate the clusters."""
