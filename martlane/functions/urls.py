"""Page URL expressions.

A product page is exactly ``/product/<digits>``; forms such as ``/product/7?ref=x``,
``/Product/7``, ``/product/7/`` and ``/product/`` are not product views.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRODUCT_PAGE = r"^/product/([0-9]+)\z"


def product_id_from_url(url: str | Column) -> Column:
    """The product id of a product-page URL, else NULL."""
    u = F.col(url) if isinstance(url, str) else url
    return F.when(u.rlike(PRODUCT_PAGE), F.regexp_extract(u, PRODUCT_PAGE, 1).try_cast("long"))


def is_product_page(url: str | Column) -> Column:
    u = F.col(url) if isinstance(url, str) else url
    return F.coalesce(u.rlike(PRODUCT_PAGE), F.lit(False))


def page_path(url: str | Column) -> Column:
    """The URL without its query string: the first ``?`` and all after it removed."""
    u = F.col(url) if isinstance(url, str) else url
    return F.substring_index(u, "?", 1)
