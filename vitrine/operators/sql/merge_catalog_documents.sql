-- Products that the suppliers' documents add to the shop: the first of each new slug.
WITH categories AS (
    SELECT slug FROM shop_categories
    UNION
    SELECT c.slug FROM (SELECT unnest(categories) AS c FROM catalog_documents) WHERE c.name IS NOT NULL AND c.slug IS NOT NULL
), entries AS (
    SELECT doc_id, generate_subscripts(products, 1) AS place, unnest(products) AS p FROM catalog_documents
), new AS (
    SELECT *, row_number() OVER (PARTITION BY p.slug ORDER BY doc_id, place) AS n,
           len(list_filter(p.variants, lambda v: v.name IS NOT NULL AND v.value IS NOT NULL)) AS sound,
           lower(p.name) AS low
    FROM entries
    WHERE p.name IS NOT NULL AND p.slug IS NOT NULL AND p.price IS NOT NULL AND p.slug NOT IN (SELECT slug FROM shop_products)
), chosen AS (
    SELECT *, CASE WHEN contains(low, 'chaveiro') OR contains(low, 'porta') THEN 'chaveiros'
                   WHEN contains(low, 'receita') THEN 'receitas'
                   WHEN contains(low, 'ghibli') OR contains(low, 'totoro') THEN 'ghibli'
                   WHEN contains(low, 'sanrio') OR contains(low, 'hello kitty') THEN 'sanrio'
                   WHEN contains(low, 'pokemon') OR contains(low, 'pikachu') THEN 'pokemon'
                   ELSE 'pelúcias' END AS category
    FROM new WHERE n = 1
)
SELECT p.slug AS slug, doc_id, p.name AS name, p.price AS price, p.stock AS stock, coalesce(sound, 0) AS variant_count,
       CASE WHEN sound > 0 THEN CAST(floor(p.stock / len(p.variants)) AS INTEGER) END AS variant_stock,
       CASE WHEN category IN (SELECT slug FROM categories) THEN category END AS category_slug
FROM chosen
