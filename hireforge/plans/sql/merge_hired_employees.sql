SELECT * FROM merged_hires
