"""Catalogue queries: lookups, browsing, search, offers, pages and samples.

Top-k lists use ``orderBy(...).limit(k)``, which Spark runs as a distributed
top-k (each partition keeps k rows, one task merges them). Per-group top-k
uses ``row_number() <= k``, which Spark turns into a partial group limit
before the shuffle, so a huge category never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium import settings as S
from emporium.functions.money import money, percent, take_percent
from emporium.functions.rules import availability
from emporium.functions.sampling import uniform
from emporium.functions.scan import running_sum
from emporium.functions.text import contains_like

PRODUCT_COLUMNS = [
    "id", "name", "brand", "category", "cost_price", "selling_price", "discount",
    "quantity", "rating", "image", "flash_sale", "trending",
]


def _ranked(df: DataFrame, order: list[Column], limit: int | None, cols: list[str], rank: str = "rank") -> DataFrame:
    """First ``limit`` rows by ``order`` with a 1-based rank column first."""
    top = df.orderBy(*order)
    if limit is not None:
        top = top.limit(limit)
    # At most ``limit`` rows reach this window.
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(rank), *cols)


def _rating_order() -> list[Column]:
    return [F.col("rating").desc_nulls_last(), F.col("id").asc()]


# ---------------------------------------------------------------- lookups


def product_lookup(products: DataFrame, cart_events: DataFrame) -> DataFrame:
    """Catalogue rows of every product id requested by cart events, in one pass."""
    wanted = cart_events.select(F.col("product_id").alias("id")).where(F.col("id").isNotNull())
    return products.join(wanted, "id", "left_semi").select(*PRODUCT_COLUMNS)


PRODUCT_LOOKUP_SQL = """
SELECT * FROM products WHERE id IN (SELECT product_id FROM cart_events WHERE product_id IS NOT NULL)
"""


def categories(products: DataFrame) -> DataFrame:
    cats = products.select("category").distinct()
    # One row per category, a small result ranked in one partition.
    w = Window.orderBy("category")
    return cats.select("category", F.row_number().over(w).cast("int").alias("position"))


CATEGORIES_SQL = """
SELECT category, CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS position
FROM (SELECT DISTINCT category FROM products)
"""


def product_count(products: DataFrame, page_size: int = 12) -> DataFrame:
    """Products per category plus an ``All`` row, with the last page index.

    The overall count sums the categories' counts; an empty catalogue has 0.
    """
    by_category = products.groupBy("category").agg(F.count("*").alias("n_products"))
    everything = by_category.agg(F.coalesce(F.sum("n_products"), F.lit(0)).alias("n_products"))
    counts = by_category.unionByName(everything.select(F.lit("All").alias("category"), "n_products"))
    return counts.select(
        "category",
        "n_products",
        F.greatest(F.lit(0), F.floor((F.col("n_products") - 1) / page_size)).cast("long").alias("last_page"),
    )


PRODUCT_COUNT_SQL = """
WITH c AS (SELECT category, COUNT(*) AS n FROM products GROUP BY category
           UNION ALL SELECT 'All', COUNT(*) FROM products)
SELECT category, CAST(n AS BIGINT) AS n_products, CAST(greatest(0, floor((n - 1) / 12)) AS BIGINT) AS last_page FROM c
"""


def product_page(products: DataFrame, page: int = 3, page_size: int = 12, category: str | None = "All") -> DataFrame:
    """One zero-based page by id, optionally within one category."""
    rows = products
    if category not in (None, "", "All"):
        rows = rows.where(F.col("category") == F.lit(category))
    start = page * page_size
    window_rows = rows.orderBy("id").limit(start + page_size).offset(start)
    w = Window.orderBy("id")
    return window_rows.select(
        F.row_number().over(w).cast("int").alias("position"), "id", "name", "category", "selling_price", "quantity"
    )


PRODUCT_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position, id, name, category, selling_price, quantity
FROM (SELECT * FROM products ORDER BY id LIMIT 12 OFFSET 36)
"""

# ---------------------------------------------------------------- browse and search

SORTS = {
    "price_asc": ("selling_price", "asc"),
    "price_desc": ("selling_price", "desc"),
    "rating": ("rating", "desc"),
    "discount": ("discount", "desc"),
}


def sort_order(sort: str) -> list[Column]:
    """The storefront's sort: one of :data:`SORTS`, else by id; ties by id."""
    if sort not in SORTS:
        return [F.col("id").asc()]
    col, direction = SORTS[sort]
    first = F.col(col).asc_nulls_last() if direction == "asc" else F.col(col).desc_nulls_last()
    return [first, F.col("id").asc()]


def browse_filter(
    phrase: str = "",
    category: str = "All",
    flash_only: bool = False,
    trending_only: bool = False,
) -> Column:
    """The storefront's filter: phrase in name or brand, category, flags."""
    cond = F.lit(True)
    term = phrase.strip()
    if term:
        t = F.lit(term)
        cond = cond & (contains_like(F.col("name"), t) | contains_like(F.col("brand"), t))
    if category != "All":
        cond = cond & (F.col("category") == F.lit(category))
    if flash_only:
        cond = cond & F.coalesce(F.col("flash_sale"), F.lit(False))
    if trending_only:
        cond = cond & F.coalesce(F.col("trending"), F.lit(False))
    return cond


def catalog_browse(
    products: DataFrame,
    phrase: str = "lamp",
    category: str = "All",
    flash_only: bool = False,
    trending_only: bool = False,
    sort: str = "id",
    limit: int = 24,
) -> DataFrame:
    rows = products.where(browse_filter(phrase, category, flash_only, trending_only))
    order = sort_order(sort)
    return _ranked(rows, order, limit, ["id", "name", "selling_price", "rating", "discount"])


CATALOG_BROWSE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, id, name, selling_price, rating, discount
FROM (SELECT * FROM products
      WHERE lower(name) LIKE '%lamp%' ESCAPE '\\' OR lower(brand) LIKE '%lamp%' ESCAPE '\\'
      ORDER BY id LIMIT 24)
"""


def browse_totals(products: DataFrame, phrase: str = "deluxe") -> DataFrame:
    """How many products a browse for ``phrase`` finds, per category (and ``All``) and choice of flags.

    One pass counts all four choices of flags per category; combinations that
    find nothing have 0.
    """
    flags = {f"n{i}": (i > 1, i % 2 == 1) for i in range(4)}
    by_category = products.groupBy("category").agg(
        *[F.count_if(browse_filter(phrase, "All", flash, trending)).alias(n) for n, (flash, trending) in flags.items()]
    )
    everything = by_category.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in flags])
    counts = by_category.unionByName(everything.withColumn("category", F.lit("All")))
    return counts.select("category", F.inline(F.array(*[
        F.struct(F.lit(flash).alias("flash_only"), F.lit(trending).alias("trending_only"), F.col(n).alias("n_products"))
        for n, (flash, trending) in flags.items()
    ])))


BROWSE_TOTALS_SQL = """
WITH c AS (SELECT DISTINCT category FROM products UNION ALL SELECT 'All'),
f AS (SELECT * FROM (VALUES (false, false), (false, true), (true, false), (true, true)) AS t(flash_only, trending_only)),
p AS (SELECT * FROM products WHERE lower(name) LIKE '%deluxe%' OR lower(brand) LIKE '%deluxe%')
SELECT c.category, flash_only, trending_only, CAST(COUNT(p.id) AS BIGINT) AS n_products
FROM c CROSS JOIN f LEFT JOIN p ON (c.category = 'All' OR p.category = c.category)
  AND (NOT flash_only OR p.flash_sale) AND (NOT trending_only OR p.trending)
GROUP BY ALL
"""


def search_condition(term: str) -> Column | None:
    """Every white-space separated word occurs in name, brand or category."""
    words = term.split()
    if not words:
        return None
    cond = F.lit(True)
    for word in words:
        w = F.lit(word)
        cond = cond & (
            contains_like(F.col("name"), w) | contains_like(F.col("brand"), w) | contains_like(F.col("category"), w)
        )
    return cond


def product_search(products: DataFrame, term: str = "compact lamp", limit: int = 5) -> DataFrame:
    cond = search_condition(term)
    rows = products.where(cond) if cond is not None else products.limit(0)
    return _ranked(rows, _rating_order(), limit, ["id", "name", "brand", "category", "rating"])


PRODUCT_SEARCH_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rating DESC NULLS LAST, id) AS INTEGER) AS rank, id, name, brand, category, rating
FROM (SELECT * FROM products
      WHERE (COALESCE(lower(name) LIKE '%compact%', false) OR COALESCE(lower(brand) LIKE '%compact%', false)
             OR COALESCE(lower(category) LIKE '%compact%', false))
        AND (COALESCE(lower(name) LIKE '%lamp%', false) OR COALESCE(lower(brand) LIKE '%lamp%', false)
             OR COALESCE(lower(category) LIKE '%lamp%', false))
      ORDER BY rating DESC NULLS LAST, id LIMIT 5)
"""

# ---------------------------------------------------------------- offers and lists


def product_offers(products: DataFrame) -> DataFrame:
    d = percent("discount")
    price = take_percent(money("selling_price"), d)
    badge_discount = F.when(d > 0, F.concat(F.lit("-"), d.cast("int").cast("string"), F.lit("%")))
    badges = F.array_compact(
        F.array(
            F.when(F.col("flash_sale"), F.lit("FLASH")),
            F.when(F.col("trending"), F.lit("TRENDING")),
            badge_discount,
        )
    )
    return products.select(
        "id",
        price.alias("price"),
        F.when(d > 0, money("selling_price")).alias("former_price"),
        availability(F.col("quantity")).alias("availability"),
        badges.alias("badges"),
    )


PRODUCT_OFFERS_SQL = """
WITH p AS (SELECT *, CAST(selling_price AS DECIMAL(18,2)) AS sp, COALESCE(CAST(discount AS DECIMAL(5,2)), 0) AS d FROM products)
SELECT id, CASE WHEN d > 0 THEN CAST(round(sp * (100 - d) * 0.01, 2) AS DECIMAL(18,2)) ELSE sp END AS price,
  CASE WHEN d > 0 THEN sp END AS former_price,
  CASE WHEN quantity <= 0 THEN 'out' WHEN quantity <= 15 THEN 'low' ELSE 'in' END AS availability,
  list_filter([CASE WHEN flash_sale THEN 'FLASH' END, CASE WHEN trending THEN 'TRENDING' END,
               CASE WHEN d > 0 THEN '-' || CAST(CAST(floor(d) AS INTEGER) AS VARCHAR) || '%' END], lambda b: b IS NOT NULL) AS badges
FROM p
"""


def trending_products(products: DataFrame, limit: int = 5) -> DataFrame:
    rows = products.where(F.col("trending") & (F.col("quantity") > 0))
    return _ranked(rows, _rating_order(), limit, ["id", "name", "rating", "selling_price", "discount"])


TRENDING_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rating DESC NULLS LAST, id) AS INTEGER) AS rank, id, name, rating, selling_price, discount
FROM (SELECT * FROM products WHERE trending AND quantity > 0 ORDER BY rating DESC NULLS LAST, id LIMIT 5)
"""


def flash_sale_products(products: DataFrame, limit: int = 5) -> DataFrame:
    rows = products.where(F.col("flash_sale") & (F.col("quantity") > 0))
    order = [F.col("discount").desc_nulls_last(), F.col("id").asc()]
    return _ranked(rows, order, limit, ["id", "name", "discount", "selling_price", "rating"])


FLASH_SALE_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY discount DESC NULLS LAST, id) AS INTEGER) AS rank, id, name, discount, selling_price, rating
FROM (SELECT * FROM products WHERE flash_sale AND quantity > 0 ORDER BY discount DESC NULLS LAST, id LIMIT 5)
"""


def top_rated_products(products: DataFrame, limit: int = 5) -> DataFrame:
    """Best-rated in-stock products, top ``limit`` in every category at once."""
    rows = products.where(F.col("quantity") > 0)
    w = Window.partitionBy("category").orderBy(*_rating_order())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "id", "name", "rating")


TOP_RATED_PRODUCTS_SQL = """
SELECT category, CAST(rank AS INTEGER) AS rank, id, name, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY rating DESC NULLS LAST, id) AS rank
  FROM products WHERE quantity > 0) WHERE rank <= 5
"""


def top_rated_in_category(products: DataFrame, category: str | None = "desk LAMPS", limit: int = 5) -> DataFrame:
    """Best-rated in-stock products of one category, whatever its capitals; no name takes every category."""
    rows = products.where(F.col("quantity") > 0)
    if category:
        rows = rows.where(F.lower("category") == F.lower(F.lit(category)))
    return _ranked(rows, _rating_order(), limit, ["id", "name", "category", "rating"])


TOP_RATED_IN_CATEGORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rating DESC NULLS LAST, id) AS INTEGER) AS rank, id, name, category, rating
FROM (SELECT * FROM products WHERE quantity > 0 AND lower(category) = 'desk lamps' ORDER BY rating DESC NULLS LAST, id LIMIT 5)
"""


def restock_candidates(products: DataFrame, reorder_point: int = S.REORDER_POINT) -> DataFrame:
    return products.where(F.col("quantity") < reorder_point).select("id", "name", "category", "quantity")


RESTOCK_CANDIDATES_SQL = "SELECT id, name, category, quantity FROM products WHERE quantity < 40"

# ---------------------------------------------------------------- images


def product_images(
    products: DataFrame,
    image_pools: DataFrame,
    fallback_prefix: str = S.IMAGE_FALLBACK_PREFIX,
    id_bucket_chars: int = 10,
) -> DataFrame:
    """Cycle each category's image pool over its products in id order.

    The i-th product of a category (from 0, by id) is numbered with a
    two-level running count: ids are grouped by a fixed-length prefix, which
    keeps byte order, so a large category is numbered by many tasks.
    """
    numbered = running_sum(
        products.select("id", "category", F.lit(1).alias("__one")),
        keys=["category"],
        order=[F.col("id")],
        value="__one",
        bucket=F.substring(F.col("id"), 1, id_bucket_chars),
        out="__n",
    )
    pools = image_pools.select("category", F.col("urls").alias("__urls"))
    joined = numbered.join(pools, "category", "left")
    n = F.size(F.col("__urls"))
    i = F.col("__n") - 1
    slug = F.replace(F.lower(F.col("category")), F.lit(" "), F.lit("_"))
    fallback = F.concat(F.lit(fallback_prefix), slug, F.lit(".png"))
    url = F.when(F.col("__urls").isNotNull() & (n > 0), F.element_at(F.col("__urls"), (F.pmod(i, n) + 1).cast("int")))
    return joined.select("id", "category", F.coalesce(url, fallback).alias("image_url"))


PRODUCT_IMAGES_SQL = """
WITH p AS (SELECT id, category, row_number() OVER (PARTITION BY category ORDER BY id) - 1 AS i FROM products)
SELECT p.id, p.category,
  CASE WHEN ip.urls IS NOT NULL AND len(ip.urls) > 0 THEN ip.urls[(p.i % len(ip.urls)) + 1]
       ELSE '/assets/category_fallback/' || replace(lower(p.category), ' ', '_') || '.png' END AS image_url
FROM p LEFT JOIN image_pools ip ON ip.category = p.category
"""

# ---------------------------------------------------------------- samples


def sample_products(products: DataFrame, seed: str = "42", n: int = 10, only_in_stock: bool = True) -> DataFrame:
    rows = products.where(F.col("quantity") > 0) if only_in_stock else products
    rows = rows.select("id", uniform(F.col("id"), seed).alias("u"))
    if n <= 0:
        rows = rows.limit(0)
    return _ranked(rows, [F.col("u").asc(), F.col("id").asc()], max(n, 0), ["id", "u"])


def sample_customers(customers: DataFrame, seed: str = "42", n: int = 10) -> DataFrame:
    rows = customers.select("customer_id", uniform(F.col("customer_id"), seed).alias("u"))
    if n <= 0:
        rows = rows.limit(0)
    return _ranked(rows, [F.col("u").asc(), F.col("customer_id").asc()], max(n, 0), ["customer_id", "u"])


def sample_promoted(products: DataFrame, seed: str = "42", n: int = 10) -> DataFrame:
    """Weighted pick favouring flash-sale, trending and better-rated products."""
    rating = F.coalesce(F.col("rating"), F.lit(0.0))
    score = (
        uniform(F.col("id"), seed) / (F.lit(1.0) + rating)
        - F.lit(0.4) * F.when(F.col("trending"), 1.0).otherwise(0.0)
        - F.lit(0.5) * F.when(F.col("flash_sale"), 1.0).otherwise(0.0)
    )
    rows = products.where(F.col("quantity") > 0).select("id", score.alias("score"))
    if n <= 0:
        rows = rows.limit(0)
    return _ranked(rows, [F.col("score").asc(), F.col("id").asc()], max(n, 0), ["id", "score"])


def _u_sql(col: str) -> str:
    return f"CAST(('0x' || substr(md5('42:' || {col}), 1, 8)) AS UBIGINT) / 4294967296.0"


SAMPLE_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY u, id) AS INTEGER) AS rank, id, u FROM (
  SELECT id, {_u_sql('id')} AS u FROM products WHERE quantity > 0 ORDER BY u, id LIMIT 10)
"""

SAMPLE_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY u, customer_id) AS INTEGER) AS rank, customer_id, u FROM (
  SELECT customer_id, {_u_sql('customer_id')} AS u FROM customers ORDER BY u, customer_id LIMIT 10)
"""

SAMPLE_PROMOTED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY score, id) AS INTEGER) AS rank, id, score FROM (
  SELECT id, {_u_sql('id')} / (1 + COALESCE(rating, 0)) - 0.4 * (CASE WHEN trending THEN 1 ELSE 0 END)
         - 0.5 * (CASE WHEN flash_sale THEN 1 ELSE 0 END) AS score
  FROM products WHERE quantity > 0 ORDER BY score, id LIMIT 10)
"""
