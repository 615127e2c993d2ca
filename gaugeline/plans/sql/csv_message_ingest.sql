SELECT * FROM decoded_csv_messages
