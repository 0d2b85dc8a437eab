SELECT product, total_sales FROM product_sales
