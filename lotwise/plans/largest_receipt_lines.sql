-- Receipt lines holding the largest quantity, ties kept (DuckDB dialect).
SELECT grn_item_id, grn_id, plant_lot_number, quantity
FROM grn_items WHERE quantity = (SELECT MAX(quantity) FROM grn_items)
