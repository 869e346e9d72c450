"""Column expressions for HTTP requests, status classes, referrers, user agents and hostnames."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitmill.functions.text import ascii_lower, empty_as_null

OK = 200
PARTIAL_CONTENT = 206
NOT_MODIFIED = 304
UNAUTHORIZED = 401
NOT_FOUND = 404

ANONYMOUS = "-"
ADDRESS_DOMAIN = "(address)"

# File extensions of the static assets that a browser loads with a page.
_ASSET_TYPES = (
    "css",
    "gif",
    "ico",
    "jpeg",
    "jpg",
    "js",
    "png",
    "svg",
    "webp",
    "woff",
    "woff2",
)
# User agent compatibility tokens in priority order, and generic tokens that identify no product.
_COMPATIBILITY_PRODUCTS = ("Chrome", "Safari", "Trident")
_GENERIC_PRODUCTS = ("AppleWebKit", "Gecko", "Mobile", "Mozilla", "Version")
_IPV4 = r"^\d+\.\d+\.\d+\.\d+\z"


def strip_query_string(path: Column) -> Column:
    """Return the part of a path before the first `?`."""
    return F.substring_index(path, "?", 1)


def is_page(resource: Column) -> Column:
    """Check whether a resource is an HTML page or a directory index."""
    return resource.endswith("/") | resource.endswith(".html")


def is_asset(resource: Column) -> Column:
    """Check whether a resource is an image, stylesheet, script or font."""
    return F.lower(F.substring_index(resource, ".", -1)).isin(*_ASSET_TYPES)


def is_failure(status: Column) -> Column:
    """Check whether a status is a client or server error (4xx or 5xx)."""
    return status.between(400, 599)


def is_server_error(status: Column) -> Column:
    """Check whether a status is a server error (5xx)."""
    return status.between(500, 599)


def has_referrer(tail: Column) -> Column:
    """Check whether a line's tail starts with a quoted Combined Log Format referrer."""
    return tail.rlike(r'^ "[^"]*"')


def referrer_site(tail: Column) -> Column:
    """Extract the lowercase referrer host, or null if the referrer is not an HTTP(S) URL."""
    return empty_as_null(
        ascii_lower(F.regexp_extract(tail, r'^ "(?i:https?)://([^/:?#"]*)', 1))
    )


def referrer_page(tail: Column) -> Column:
    """Extract the referrer URL without its query string or fragment, or null if not HTTP(S)."""
    return empty_as_null(
        F.regexp_extract(tail, r'^ "((?i:https?)://[^?#"]++)[^"]*"', 1)
    )


def has_agent(tail: Column) -> Column:
    """Check whether a quoted user agent follows the referrer in a line's tail."""
    return tail.rlike(r'^ "[^"]*" "[^"]*"')


def agent_product(tail: Column) -> Column:
    """Extract the user agent's browser or tool name without its version, or null if absent.

    Nearly all browser and robot user agents start with `Mozilla/`. For those, prefer the name after
    `compatible;`, then the first product outside parentheses that is not a generic or
    compatibility token.
    """
    user_agent = F.regexp_extract(tail, r'^ "[^"]*" "([^"]*)', 1)
    generic = "|".join(_COMPATIBILITY_PRODUCTS + _GENERIC_PRODUCTS)
    without_comments = F.regexp_replace(user_agent, r"\([^)]*\)?", " ")
    specific_product = F.coalesce(
        empty_as_null(
            F.regexp_extract(user_agent, r"compatible; *([A-Za-z][^/ ;)]*)", 1)
        ),
        empty_as_null(
            F.regexp_extract(
                without_comments, rf" (?!(?:{generic})/)([A-Za-z][\w.-]*)/", 1
            )
        ),
        *(
            F.when(user_agent.contains(f"{product}/"), product)
            for product in _COMPATIBILITY_PRODUCTS
        ),
    )
    first_product = F.nullif(
        empty_as_null(F.regexp_extract(user_agent, "^[^/ ]*", 0)), F.lit(ANONYMOUS)
    )
    return F.coalesce(
        F.when(user_agent.startswith("Mozilla/"), specific_product), first_product
    )


def host_domain(host: Column) -> Column:
    """Return the last two labels of a hostname, or `ADDRESS_DOMAIN` for any IP address."""
    is_ip_address = host.contains(":") | host.rlike(_IPV4)
    return F.when(is_ip_address, ADDRESS_DOMAIN).otherwise(
        F.substring_index(host, ".", -2)
    )
