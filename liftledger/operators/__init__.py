"""DataFrame transformations, from daily rollups to statistical comparisons of arms."""
