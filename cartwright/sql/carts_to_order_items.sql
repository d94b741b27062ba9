SELECT * FROM batch_items
