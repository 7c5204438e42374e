SELECT * EXCLUDE (place, ewma_14, ewma_28)
FROM {csv_records | valid_rows | filled_rows | first_per_target | series_features}
