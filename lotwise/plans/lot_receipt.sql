-- Receipt facts of every lot (DuckDB dialect).
SELECT grn_item_id, plant_lot_number, lot_number, quantity AS quantity_in_kg_at_GRN,
       count AS number_of_shrimps_in_a_kg_at_GRN, vi_inspection AS vi_inspection_during_GRN,
       rm_inspection AS rm_inspection_during_GRN, antibiotic_test AS antibiotic_test_during_GRN,
       loose_shell AS loose_shell_during_GRN, fungus_percentage AS fungus_percentage_during_GRN
FROM grn_items WHERE plant_lot_number IS NOT NULL
