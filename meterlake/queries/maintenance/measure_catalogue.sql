SELECT eem_id,
    nullif(document, '') AS document,
    nullif(cat_lev1, '') AS category,
    nullif(cat_lev2, '') AS subcategory,
    nullif(eem_name, '') AS measure_name
FROM efficiency_measures
