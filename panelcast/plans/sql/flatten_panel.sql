SELECT * FROM {fill_scattered_rows | first_per_target}
