"""Configuration for the two marketplaces, including the pagination limits that bound a crawl."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# A category is listed as the closed price range [0, MAX_PRICE] plus one open-ended range above it.
MAX_PRICE = 10_000_000


@dataclass(frozen=True)
class Marketplace:
    """Search pagination and product detail request settings for one site."""

    code: str
    origin: str
    page_size: int
    max_pages: int
    details_per_request: int
    checks_cap_on_every_page: bool
    widens_open_range: bool

    @property
    def cap(self) -> int:
        """The maximum number of products the site returns for one search."""
        return self.page_size * self.max_pages

    def stage(self, name: str) -> str:
        """Return the site-prefixed name of a crawl stage, such as ``t_discovery``."""
        return f"{self.code.lower()}_{name}"

    def owns_row(self) -> Column:
        """True for rows whose ``marketplace`` column matches this site's code."""
        return col("marketplace") == self.code


T = Marketplace(
    code="T",
    origin="https://t.example",
    page_size=60,
    max_pages=100,
    details_per_request=3,
    checks_cap_on_every_page=False,
    widens_open_range=False,
)
B = Marketplace(
    code="B",
    origin="https://b.example",
    page_size=40,
    max_pages=20,
    details_per_request=1,
    checks_cap_on_every_page=True,
    widens_open_range=True,
)
MARKETPLACES = (T, B)


def is_known_marketplace() -> Column:
    """True for rows whose ``marketplace`` column matches a configured site."""
    return col("marketplace").isin([site.code for site in MARKETPLACES])


def get_marketplace_setting(attribute: str) -> Column:
    """Look up a :class:`Marketplace` attribute for each row's site; null for an unknown site."""
    values_by_code = {site.code: getattr(site, attribute) for site in MARKETPLACES}
    when_clauses = " ".join(
        f"WHEN {code!r} THEN {value!r}" for code, value in values_by_code.items()
    )
    return expr(f"CASE marketplace {when_clauses} END")
