SELECT * FROM category_sales ORDER BY sum_category_sales DESC, category::HUGEINT NULLS LAST LIMIT 5
