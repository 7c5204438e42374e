SELECT * EXCLUDE (place, ewma_14, ewma_28) FROM {flatten_panel | series_features}
