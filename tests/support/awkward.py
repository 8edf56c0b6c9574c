"""Generate a small random crawl dataset with a high rate of edge cases.

All data is synthetic, and the malformed bodies and lines are intentional.
"""

import json
import random
from datetime import timedelta

from tests.support import builders as build

_T_CATEGORIES = [
    "home/cups",
    "home/pots",
    "toys",
    "büro/stifte",
    "a b/c%20d",
    "garden",
    "tools",
]
_B_CATEGORIES = ["CU-1", "PO-2", "TO-3", "ÄB-4", "GA-5", "XX-6"]
_SHOPS = ["big-shop", "big-shop", "small", "Ünï", "other"]
_WORDS = "red blue cup mug pot lid steel glass x100 x200 large set \u212a İ".split()
_LARGE_INT = 2**62 + 12_345


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return generated rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    return {
        "category_pages": generator.delivered(generator.category_pages()),
        "listing_pages": generator.delivered(generator.listing_pages()),
        "detail_replies": generator.delivered(generator.detail_replies()),
        "start_url_lines": generator.shuffled(generator.start_url_lines()),
        "feed_lines": generator.shuffled(generator.feed_lines()),
        "queue_messages": generator.with_copies(list(generator.queue_messages())),
        "request_log": generator.shuffled(generator.request_log()),
        "products": generator.shuffled(generator.products()),
        "offers": generator.shuffled(generator.offers()),
    }


class _EdgeCaseGenerator(random.Random):
    def chance(self, probability):
        return self.random() < probability

    def one_of(self, *values):
        return self.choice(values)

    def some_of(self, values, max_count):
        return self.choices(values, k=self.randint(0, max_count))

    def shuffled(self, rows):
        rows = list(rows)
        self.shuffle(rows)
        return rows

    def with_copies(self, rows):
        return self.shuffled(rows + self.sample(rows, len(rows) // 8) + rows[:1] * 20)

    def eroded(self, value, probability=0.04):
        """Return a copy of a JSON value with fields at any depth randomly nulled or dropped."""
        if isinstance(value, list):
            return [
                None if self.chance(probability / 2) else self.eroded(v, probability)
                for v in value
            ]
        if isinstance(value, dict):
            retained_fields = [
                (k, v) for k, v in value.items() if not self.chance(probability)
            ]
            return {
                k: None if self.chance(probability) else self.eroded(v, probability)
                for k, v in retained_fields
            }
        return value

    def damaged(self, text):
        return self.one_of(
            None,
            "",
            "<p>Please wait</p>",
            text[: len(text) * 2 // 3],
            text + text,
            text + " x",
        )

    def delivered(self, fetches):
        """Build capture rows from (marketplace, url, body, run, fields) tuples, injecting failures and retries."""
        attempts = [fetch for fetch in fetches for _ in range(self.one_of(1, 1, 1, 2))]
        rows = []
        for capture_id, (site, url, body, run, fields) in enumerate(
            self.shuffled(attempts), -5
        ):
            row = build.capture(capture_id, site, url, body, run=run, **fields)
            if self.chance(0.1):
                row["status"] = self.one_of(
                    None, 199, 204, 299, 300, 404, 422, 429, 503
                )
            if row["body"] and self.chance(0.07):
                row["body"] = self.damaged(row["body"])
            midnight = build.RUNS[run].replace(hour=0, minute=0, second=0)
            row["captured_at"] = midnight + timedelta(
                seconds=self.randint(-90, 90) * 3.5
            )
            row["worker"] = self.one_of("vm-0", "vm-0", "vm-1")
            rows.append(row)
        rows.append(
            build.capture(len(rows), "X", "https://x.example/p/a?page=1", "{}", run=3)
        )
        return self.with_copies(rows)

    def category_pages(self):
        for run in (0, 1, 2, 4):
            for _ in range(5):
                yield "T", "https://t.example/p", self._t_menu(), run, {}
                page = self.one_of("/categories/all?x=1", "/categories/", "", "/a/b/c")
                yield "B", f"https://b.example{page}", self._b_menu(), run, {}
        for depth in (50, 51):
            chain = {
                f"n{n}": [f"n{n + 1}"] if n < depth else None
                for n in range(1, depth + 1)
            }
            yield "T", "https://t.example/p", build.t_page(
                build.t_menu(["n1"], chain)
            ), 3, {}

    def _t_menu(self):
        internal_nodes = ["top", "mid", 'qu"ote.$(é)', "low"]
        children = {slug: None for slug in self.sample(_T_CATEGORIES, 4)}
        for n, key in enumerate(internal_nodes):
            child_candidates = (
                internal_nodes if self.chance(0.1) else internal_nodes[n + 1 :]
            )
            children[key] = self.some_of([*child_candidates, *_T_CATEGORIES, "gone"], 5)
        state = build.t_menu(["top", *self.some_of([*children, "gone"], 3)], children)
        state["nav.$ROOT_QUERY.categoryAllList(2)"] = {
            "categories": build.links("mid", "toys")
        }
        state["low"]["child"] += self.some_of([None, {}, {"id": 7}, "toys"], 2)
        state[self.choice(list(children))]["url"] = self.one_of(
            None, "https://t.example/p/top"
        )
        state |= {
            "7": {"url": "seven"},
            "version": self.one_of("1.2", 3, None, [1], {"a": 1.5}),
        }
        note = "}};" if self.chance(1 / 8) else ""
        entries = [*self.shuffled(state.items()), ("last", {"note": note})]
        return build.t_page(dict(entries), indent=self.one_of(None, 1))

    def _b_menu(self):
        def make_anchor():
            path = f"c4/name/{self.choice(_B_CATEGORIES)}"
            href = (
                self.one_of(
                    "/", "", "./", "../", "../../../", "x/../", "//m.b.example/"
                )
                + path
            )
            absolute_url = f"http://o.example/{path}"
            href = self.one_of(href, href, f"{href}?a=1&amp;b=/2", absolute_url, "?p=2")
            return self.one_of(
                f'<a class="category__name-level-4" href="{href}">x</a>',
                f"<a href='{href}'\n class='link category__name-level-4--new'>x</a>",
                f'<a data-href=/no title="a > href=b" class=category__name-level-4 href ="{href}">',
                f'<A CLASS="category__name-level-4" HREF="{href}">x</A>',
                f'<a class="category__name-level-3" id="category__name-level-4" href="{href}">',
                f'<abbr class="category__name-level-4" href="{href}">x</abbr>',
                f'<!-- <a class="category__name-level-4" href="{href}">x</a> -->',
                '<a class="category__name-level-4" data-href="/no">x</a>',
            )

        def make_container():
            tag = self.one_of("section", "section", "div")
            attrs = self.one_of(
                'class="categories"',
                "id=m class='wide\tcategories open'",
                "class=categories",
                'class="categories-promo"',
                'data-class="categories"',
            )
            return f"<{tag} {attrs}>{make_anchor()}<div>{make_anchor()}</div>{make_anchor()}</{tag}>"

        return f"<html>{make_anchor()}{make_container()}{make_anchor()}{make_container()}{make_anchor()}</html>"

    def listing_pages(self):
        for run in (0, 1):
            for site, categories in (
                ("T", _T_CATEGORIES[:-1]),
                ("B", _B_CATEGORIES[:-1]),
            ):
                for category in categories:
                    for lo, hi in ((0, 10_000_000), (10_000_000, None)):
                        yield from self._crawl(
                            run, site, category, lo, hi, self.randint(0, 3)
                        )
                edge_case_ranges = (
                    (99_000, 99_000),
                    (0, 1),
                    (-7, 2),
                    (_LARGE_INT, None),
                    (_LARGE_INT, 2**63 - 1),
                )
                for lo, hi in edge_case_ranges:
                    yield from self._crawl(run, site, categories[0], lo, hi, 1)
                base_url = build.listing_url(site, categories[1])
                for url in (
                    base_url.replace("page=1", "page=x"),
                    base_url.replace("=10000000", "=0"),
                    base_url.replace("=0&", "=&") + "&subpage=3#page=9",
                    base_url.replace("=10000000", "=1.5"),
                    base_url.replace("/p/", "/q/").replace("category=", "subcategory="),
                ):
                    yield site, url, self._listing(site, 130, 3), run, {}

    def _crawl(self, run, site, category, lo, hi, splits):
        exceeds_cap = splits > 0
        count = (
            self.one_of(6001, 12_345)
            if exceeds_cap
            else self.one_of(None, 0, 61, 300, 800, 6000)
        )
        num_pages = self.one_of(1, 1, 2, 3, 6)
        for page in range(1, num_pages + 1):
            reported_count = (
                700 if exceeds_cap and page == 1 and self.chance(0.15) else count
            )
            if not self.chance(0.08):
                url = build.listing_url(site, category, lo, hi, page)
                status = {"status": 422} if site == "B" and count is None else {}
                body = self._listing(
                    site, reported_count, num_pages + self.randint(-1, 1)
                )
                yield site, url, body, run, status
        if exceeds_cap and hi is None and lo < _LARGE_INT:
            yield from self._crawl(run, site, category, 2 * lo, None, splits - 1)
        elif exceeds_cap and hi is not None and lo < hi:
            for subrange in ((lo, (lo + hi) // 2), ((lo + hi) // 2 + 1, hi)):
                yield from self._crawl(
                    run, site, category, *subrange, self.randint(0, splits - 1)
                )

    def _listing(self, site, count, num_pages):
        product_ids = [0, *self.some_of(range(60), 3)]
        if site == "B":
            return self.eroded(
                build.b_listing(count, [f"P{n}" for n in product_ids], num_pages), 0.02
            )
        queries = ("", "", "?src=ad/1")
        urls = [
            f"https://t.example/{_SHOPS[n % 5]}/k{n}{self.choice(queries)}"
            for n in product_ids
        ]
        state = build.t_search_state(
            urls + self.some_of([None, "https://t.example/keyless"], 1)
        )
        search = state["$ROOT_QUERY.searchProduct({})"]
        search["products"][:0] = self.some_of(build.links("gone"), 1)
        unrelated_searches = {
            f"{prefix}$ROOT_QUERY.searchProduct(2)": {"products": []}
            for prefix in ("ads.", "")
        }
        entries = [
            *list(unrelated_searches.items())[:1],
            *state.items(),
            *list(unrelated_searches.items())[1:],
        ]
        count_text = self.one_of("many", "", "1,2") if self.chance(0.03) else count
        return build.t_page(dict(entries), build.t_count_section(count_text))

    def detail_replies(self):
        for run in (0, 1):
            for _ in range(40):
                yield self._t_reply(run)
            for n in self.sample(range(70), 30):
                variant_ids = [
                    f"P{n}-{k:02}"
                    for k in self.shuffled(range(self.one_of(1, 2, 3, 12)))
                ]
                for k, variant_id in enumerate(variant_ids):
                    brand = {"name": self.one_of("no brand", "No Brand", "Acme")}
                    linked_ids = variant_ids[max(k - 1, 0) : k + 2]
                    body = json.dumps(
                        self.eroded(
                            build.b_summary(variant_id, linked_ids, brand=brand)
                        )
                    ).replace("250.0", self.one_of("250.0", "12345678.50", "1e3", "7"))
                    url = build.b_url(variant_id, False) if k else build.b_url(f"P{n}")
                    scrape_variants = self.one_of(False, False, None) if k else True
                    yield "B", url, body, run, {"scrape_variants": scrape_variants}

    def _t_reply(self, run):
        requested_products = [
            (_SHOPS[n % 5], f"k{n}")
            for n in self.choices(range(70), k=self.randint(1, 3))
        ]
        variants = (None, None, [], [[3, 1], [2, 9], [], [4, 4]])
        elements = [
            build.t_element(*product, self.choice(variants))
            for product in requested_products
        ]
        for element in elements:
            components = element["data"]["pdpGetLayout"]["components"]
            components += [{"name": self.choice(components)["name"], "data": []}]
            if self.chance(0.2):
                components.reverse()
        requests = self.eroded(
            [build.t_request(*product) for product in requested_products]
        )
        elements = self.eroded(
            self.one_of(elements, elements, elements[:-1], elements * 2)
        )
        if self.chance(0.15):
            requests = requests[0]
            elements = (elements or [{}])[0]
        request_body = json.dumps(requests)
        request_body = self.damaged(request_body) if self.chance(0.08) else request_body
        return (
            "T",
            "https://gql.t.example/",
            elements,
            run,
            {"request_body": request_body},
        )

    def start_url_lines(self):
        urls = [f"https://b.example/c4/name/{code}" for code in _B_CATEGORIES[2:]]
        edge_case_lines = [
            None,
            "",
            "\r",
            "url",
            "OLD-9",
            '"a,b"/c,d',
            "#note/x",
            "a\\b/",
            "x\ry/z",
            "null",
        ]
        for path in (
            "lists/b.csv",
            "lists/Z.csv",
            "lists/é =%2F+.csv",
            "lists/\U0001f600",
            "007",
        ):
            lines = [f" {url}\t\r" for url in self.some_of(urls, 2)] + self.some_of(
                edge_case_lines, 12
            )
            yield from build.file_lines(
                path, self.one_of("\ufeffurl\r", None, urls[0]), *lines
            )

    def feed_lines(self):
        paths = [build.feed_path(run, n) for run in (2, 3, 4, 5) for n in (2, 10)]
        paths += ["feeds/t_products/20251345-000000/0.jl", "feeds/é =%.jl"]
        schema_violations = [
            {"price": "12"},
            {"stock": 5.0, "name": True},
            {"sale_count": 2**63},
            {"rating": "NaN", "categories": "Home"},
            {"brand": {"name": "x"}, "description": ["x"], "options": {"key": "k"}},
            {"review_count": False, "image_urls": ""},
        ]
        for file_index, path in enumerate(paths):
            lines = [None, " \t\r"]
            for _ in range(15):
                record = dict(self.shuffled(self._record(self.randrange(60)).items()))
                record = self.eroded(
                    record | {"extra": {"weight": 1.5, "name": 'a "weight": 5,'}}
                )
                invalid_fields = (
                    self.choice(schema_violations)
                    if file_index % 3 == 1 and self.chance(0.3)
                    else {}
                )
                line = json.dumps(
                    record | invalid_fields, ensure_ascii=self.chance(0.5)
                )
                line = line.replace(
                    '"250.0"', self.one_of("250.00", "-0", "1E+3", "12345678.5")
                )
                if file_index % 4 == 2 and self.chance(0.3):
                    line = self.one_of(
                        self.damaged(line), f"[{line}]", "12", "null", "{'url': 1}"
                    )
                lines.append(line)
            yield from build.file_lines(
                path, *self.shuffled(lines + lines[-2:] + ["{}"])
            )

    def queue_messages(self):
        queues = [
            f"{site}_discovery:{suffix}"
            for site in "tb"
            for suffix in ("items", "start_urls")
        ]
        queues += [
            "t_categories:items",
            "t_products:start_urls",
            "t_discovery:start_urls:old",
        ]
        for message_id in self.sample(range(-50, 10**12), 300):
            shop = self.choice(_SHOPS)
            url_suffix = self.one_of(
                "k1", "k1", "k2?x=/1", "k3/more", "?x", "", f"k{self.randrange(9)}"
            )
            value = self.one_of(
                f"https://t.example/{shop}/{url_suffix}", self.choice(_T_CATEGORIES)
            )
            text = json.dumps({self.one_of("url", "category_slug"): value})
            payload = self.one_of(
                *(
                    value,
                    text,
                    text,
                    f" \t{value}\r\n",
                    f"\n{text} ",
                    self.damaged(text),
                ),
                *(
                    {"url": invalid_url, "category_slug": f" {value}"}
                    for invalid_url in ("", None, 5)
                ),
                *({"category_slug": [value]}, "{'url': 'a/b'}", "[1]", " "),
            )
            yield build.message(message_id, self.choice(queues), payload)

    def request_log(self):
        for request_id in range(300):
            query = "&".join(self.some_of(["a=1", "a=", "B=2", "", "é=?", "a=%31"], 3))
            yield {
                "request_id": request_id,
                "stage": self.one_of("t_products", "b_products"),
                "worker": "vm-0",
                "queued_at": build.RUNS[0],
                "http_method": self.one_of("GET", "GET", "POST"),
                "url": "https://t.example/"
                + self.one_of("", f"?{query}", f"?{query}#x", "#x?b"),
                "body": self.one_of(None, "", "", "{}"),
                "dont_filter": self.one_of(None, False, False, True),
            }

    def products(self):
        for row_id in range(900):
            product_id = 0 if self.chance(1 / 3) else self.randrange(10, 130)
            record = self._record(product_id)
            record |= {name: None for name in record if self.chance(0.05)}
            site = (
                self.one_of("T", "B", "X")
                if self.chance(0.03)
                else "TB"[product_id % 2]
            )
            run = self.choice((0, 1, 2, 3, 4) if site == "T" else (0, 1, 3, 4))
            yield record | {
                "row_id": row_id,
                "run_ts": build.RUNS[run],
                "marketplace": site,
            }

    def _record(self, product_id):
        long_name = [f"w{n}" for n in range(self.randint(25, 45))]
        name = (
            long_name
            if self.chance(0.1)
            else self.some_of(_WORDS[: 5 + product_id % 10], 6)
        )
        options = [
            {"key": k, "value": v}
            for k in (" Size", "size ", "")
            for v in ("É", "é", None)
        ]
        images = [
            "",
            None,
            f"{product_id}.jpg",
            f"{product_id + 1}.jpg",
            f"{product_id + 2}.jpg",
        ]
        return {
            "name": self.one_of(" ", " - ", "_").join(name),
            "description": self.one_of(
                "", " \n", 'two\r\n"lines" \\ \u2028 \U0001f600'
            ),
            "options": self.some_of(options, 3),
            "url": f"https://shop.example/{product_id}",
            "marketplace": "TB"[product_id % 2],
            "category_breadcrumb": self.one_of("cups", "cups", "Cups", "pots"),
            "price": self.one_of(
                100, 100, 100, 90, 110, 1000, 1001, 10, 9, 0, -5, 2**61
            ),
            "strike_price": self.one_of(None, None, 0, 100, 120, 5000),
            "weight": self.one_of(
                "250.0", "2 KILOGRAM", " 1.5  kg ", " GRAM", "3 ", "0", "1."
            ),
            "brand": self.one_of(
                "Acme", " ACME ", "Bolt", "Ölé", "Zed", "No Brand", "", None
            ),
            "stock": self.one_of(0, 0, -1, 1, 5),
            "shop_name": self.one_of("Old name", "New name"),
            "shop_domain": _SHOPS[product_id % 5],
            "image_urls": self.some_of(images, 4)
            + ["placeholder.jpg"] * (product_id < 40),
            "rating": self.one_of(0.0, 1.0, 4.5, 5.0, 7.0),
            "review_count": self.one_of(0, 3),
            "view_count": self.one_of(5, 9),
            "sale_count": self.one_of(0, 5, 10, 20, 40),
            "categories": self.some_of(["Home", "Cups", "Home > Cups", "", None], 3),
        }

    def offers(self):
        prices = {
            ("B", "hot"): [99_000] * 900
            + [self.randrange(98_000, 101_000) for _ in range(2500)],
            ("B", "at the cap"): [5] * 800 + [10_000_001] * 800,
            ("B", "ends"): [0] * 801
            + [10_000_000] * 801
            + [-1, None, 5_000_000, 5_000_001],
            ("B", "dear"): [self.randrange(10**7, 10**9) for _ in range(1500)]
            + [20_000_000] * 9,
            ("B", "dearest"): [2**63 - 1] * 801,
            ("T", "hot"): [int(self.lognormvariate(11, 2)) for _ in range(14_000)],
            ("T", "dear"): [50_000_000] * 6001,
            ("T", ""): [7],
            ("T", None): [7],
            ("X", "hot"): [7],
        }
        offers = [
            (*key, price)
            for key, category_prices in prices.items()
            for price in category_prices
        ]
        for offer_id, (site, category, price) in enumerate(offers):
            shop = self.one_of(None, "", "big", f"shop-{int(self.paretovariate(0.6))}")
            fields = dict(
                marketplace=site, category=category, shop_domain=shop, price=price
            )
            yield {"offer_id": offer_id, **fields}
