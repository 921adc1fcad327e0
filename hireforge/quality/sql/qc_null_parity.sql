SELECT * EXCLUDE (place), bronze_nulls = silver_nulls AS passed FROM null_counts
