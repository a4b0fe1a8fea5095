"""Reports over the stored lists: charts, list history, data quality, sketches, similarity and networks."""
