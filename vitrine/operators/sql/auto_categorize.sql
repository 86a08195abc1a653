-- One keyword category per product, linked where a category with that exact slug exists.
WITH chosen AS (
  SELECT id AS product_id,
         CASE WHEN contains(lower(name), 'chaveiro') OR contains(lower(name), 'porta') THEN 'chaveiros'
              WHEN contains(lower(name), 'receita') THEN 'receitas'
              WHEN contains(lower(name), 'ghibli') OR contains(lower(name), 'totoro') THEN 'ghibli'
              WHEN contains(lower(name), 'sanrio') OR contains(lower(name), 'hello kitty') THEN 'sanrio'
              WHEN contains(lower(name), 'pokemon') OR contains(lower(name), 'pikachu') THEN 'pokemon'
              ELSE 'pelúcias' END AS category_slug
  FROM shop_products)
SELECT chosen.product_id, chosen.category_slug, c.id AS category_id
FROM chosen JOIN shop_categories c ON c.slug = chosen.category_slug
