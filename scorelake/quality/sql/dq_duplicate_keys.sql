SELECT dataset, row_id, key_value, group_size FROM keyed_rows WHERE group_size > 1
