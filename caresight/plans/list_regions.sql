SELECT region FROM regions
