SELECT * FROM category_sales ORDER BY sum_category_sales, category::HUGEINT NULLS LAST LIMIT 5
