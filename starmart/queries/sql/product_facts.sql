-- The facts that have a product, with its name and category.
SELECT facts.*, product_name, category FROM {{facts}} AS facts JOIN gold_products USING (product_id)
