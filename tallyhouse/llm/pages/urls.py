"""Column expressions for parsing URLs."""

from __future__ import annotations

from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    translate,
    when,
)

# Common second-level registry labels under country-code TLDs, as in co.uk or com.br.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")
# Public suffixes of hosting services, whose subdomains have unrelated owners.
HOSTING_SUFFIXES = (
    "blogspot.com",
    "github.io",
    "herokuapp.com",
    "netlify.app",
    "pages.dev",
    "wordpress.com",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS = r"\A(?:[0-9.]+|\[.*)\z"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first ``://`` up to a ``/``, ``?`` or ``#``; empty if absent."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the path without query or fragment; empty for a null URL or one without ``://``."""
    return _extract_url_part(url, 2)


def extract_site(host: Column) -> Column:
    """Strip the credentials, port and trailing dot from a host."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(?::[0-9]*)?\z", "")


def extract_public_suffix(
    site: Column, suffixes: Collection[str] = HOSTING_SUFFIXES
) -> Column:
    """Return the longest match among ``suffixes`` and country-code registries, else the TLD; empty for an IP."""
    candidates = [substring_index(site, ".", -n_labels) for n_labels in (4, 3, 2)]
    is_registry = candidates[-1].rlike(
        rf"\A(?:{'|'.join(REGISTRY_LABELS)})\.[a-z][a-z]\z"
    )
    return coalesce(
        when(site.rlike(_IP_ADDRESS), ""),
        *[when(candidate.isin(list(suffixes)), candidate) for candidate in candidates],
        when(is_registry, candidates[-1]),
        substring_index(site, ".", -1),
    )


def extract_registered_domain(site: Column, suffix: Column) -> Column:
    """Return the public suffix plus one label (eTLD+1), or the site itself if the suffix is empty."""
    n_labels = size(split(suffix, r"\.")) + 1
    return when(suffix == "", site).otherwise(
        call_function("substring_index", site, lit("."), -n_labels)
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url.cast("string"), lit("")), _HOST_AND_PATH, group)
