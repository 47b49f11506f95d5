"""Pagination helpers: page counts, URLs and payloads for product requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislemill.functions.json_values import (
    to_compact_json,
    to_json_with_nulls,
    set_json_field,
)

# Sentinel page number under which a category's count request is stored.
COUNT_PAGE = 0


def page_count(total: Column, page_size: Column | int) -> Column:
    """Return the number of pages needed for ``total`` records, or 0 if it is null or not positive."""
    return F.greatest(F.ceil(total / page_size), F.lit(0))


def build_post_payload(
    node_id: Column, slug: Column, description: Column, page: Column, page_size: int
) -> Column:
    """Build the JSON request body for one page of a category. Count requests use page 1."""
    url_path = F.concat(F.lit("/shop/browse/"), slug)
    # The keys and fixed values that the bundled feed expects.
    body = {
        "categoryId": node_id,
        "pageNumber": F.greatest(page, F.lit(1)),
        "pageSize": F.lit(page_size),
        "sortType": F.lit("CUPAsc"),
        "url": url_path,
        "location": url_path,
        "formatObject": to_json_with_nulls(F.struct(description.alias("name"))),
        "isSpecial": F.lit(None).cast("boolean"),
        "isBundle": F.lit(False),
        "isMobile": F.lit(False),
        "filters": F.array().cast("array<string>"),
        "token": F.lit(""),
        "enableGp": F.lit(False),
        "isHideUnavailableProducts": F.lit(False),
    }
    return to_json_with_nulls(
        F.struct(*[value.alias(key) for key, value in body.items()])
    )


def build_page_url(base_url: Column | str, slug: Column, page: Column) -> Column:
    """Build the URL for one page of a category. Count requests omit the page parameter."""
    page_param = F.when(page == COUNT_PAGE, "").otherwise(
        F.concat(F.lit("page="), page, F.lit("&"))
    )
    return F.concat(
        F.lit(base_url), slug, F.lit(".json?"), page_param, F.lit("slug="), slug
    )


def set_page_number(template: Column | str, page: Column) -> Column:
    """Add or overwrite the top-level pageNumber in a request template and return it as JSON."""
    return to_compact_json(set_json_field(template, "pageNumber", page.cast("variant")))
