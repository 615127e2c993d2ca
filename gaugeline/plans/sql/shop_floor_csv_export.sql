SELECT nullif(record_id, '') AS record_id, nullif(of_id, '') AS of_id, line_id,
    nullif(line_label, '') AS line_label, nullif(shop_floor_type, '') AS shop_floor_type,
    date_start, date_finish, data_quantity, nullif(data_type, '') AS data_type,
    nullif(doc_class, '') AS doc_class, prod_status
FROM floor_events
