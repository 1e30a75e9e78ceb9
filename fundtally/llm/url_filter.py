"""Allow or block URLs using site rules and glob patterns, all matched by a single `wildcards.GlobAutomaton`."""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from fundtally.llm.wildcards import GlobAutomaton, escape
from fundtally.llm.workers import decoded, per_text

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = re.compile(r"://([^/?#]*)([^?#]*)([^#]*)")
_PORT = re.compile(r":[0-9]*\Z")
_PERCENT_ESCAPE = re.compile("%([0-9A-Fa-f]{2})")
_UNRESERVED = frozenset(string.ascii_letters + string.digits + "-._~")
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

_VERDICT_COLUMNS = ("host", "path", "rule", "verdict", "pattern")


@dataclass(frozen=True)
class GlobRule:
    """A rule that allows or blocks URLs whose `canonical_url` fully matches `pattern` (see `wildcards`)."""

    verdict: str
    pattern: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


@dataclass(frozen=True)
class SiteRule:
    """A rule that allows or blocks URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if "/" in self.host or not self.path.startswith("/"):
            raise ValueError(
                f"a host has no slash and a path starts with one, unlike {self.host} and {self.path}"
            )

    @property
    def name(self) -> str:
        return self.host.translate(_LOWER_CASE) + self.path

    def as_globs(self) -> list[GlobRule]:
        return [
            GlobRule(self.verdict, f"{subdomain}{escape(self.name)}**")
            for subdomain in ("", "*.")
        ]


def _build_host_word_globs(word: str) -> list[str]:
    return [f"{prefix}{word}[.-]*/**" for prefix in ("", "*[.-]")]


# Gambling, pharmacy spam, adult content, advertising, executables, and pages behind a login or a session.
STANDARD_BLOCKLIST = tuple(
    GlobRule(BLOCK, pattern)
    for pattern in (
        *(f"*{substring}*/**" for substring in ("casino", "viagra", "porn")),
        *(
            glob
            for word in ("poker", "betting", "pills", "adult", "xxx", "spam", "ads")
            for glob in _build_host_word_globs(word)
        ),
        *(f"*/**.{extension}" for extension in ("exe", "msi", "apk", "dmg")),
        "*/wp-admin/**",
        "**/wp-login.php**",
        "**[?&;]phpsessid=**",
        "**[?&;]jsessionid=**",
    )
)


def _split(url: str) -> tuple[str, str, str]:
    """Split a URL into its lowercased host, raw path and raw query. All three are empty if it lacks `://`."""
    parts = _URL_PARTS.search(url)
    return (
        (parts[1].translate(_LOWER_CASE), parts[2], parts[3]) if parts else ("", "", "")
    )


def _decode_unreserved(match: re.Match) -> str:
    character = chr(int(match[1], 16))
    return character if character in _UNRESERVED else match[0]


def canonical_url(url: str) -> str:
    """Return the lowercased host, path and query without userinfo, port, needless percent-encoding, or empty or dot segments."""
    host, path, query = (
        _PERCENT_ESCAPE.sub(_decode_unreserved, part).lower() for part in _split(url)
    )
    segments = []
    for segment in path.split("/"):
        if segment == "..":
            del segments[-1:]
        elif segment not in ("", "."):
            segments.append(segment)
    if path.endswith(("/", "/.", "/..")):
        segments.append("")
    return f"{_PORT.sub('', host.rpartition('@')[2]).rstrip('.')}/{'/'.join(segments)}{query}"


class UrlPolicy:
    """Applies the longest matching site rule, else the first matching glob rule, else the `default` verdict.

    Among site rules of equal length, block rules take precedence.
    """

    def __init__(
        self,
        sites: Sequence[SiteRule] = (),
        globs: Sequence[GlobRule] = (),
        default: str = ALLOW,
    ):
        sorted_sites = sorted(
            sites, key=lambda site: (-len(site.name), site.verdict != BLOCK, site.name)
        )
        self._sites = [site for site in sorted_sites for _ in site.as_globs()]
        self._globs = [
            *(glob for site in sorted_sites for glob in site.as_globs()),
            *globs,
            GlobRule(default, "**"),
        ]
        self._automaton = GlobAutomaton([glob.pattern for glob in self._globs])

    def judge(self, urls: list[str]) -> list[tuple]:
        """Evaluate the policy and return one tuple of `_VERDICT_COLUMNS` values per URL."""
        parts = [_split(url)[:2] for url in urls]
        raw_matches = self._automaton.first_matches(
            [host + path for host, path in parts]
        )
        canonical_matches = self._automaton.first_matches(
            [canonical_url(url) for url in urls]
        )
        results = []
        for (host, path), raw_index, canonical_index in zip(
            parts, raw_matches, canonical_matches
        ):
            site_rule_name = (
                self._sites[raw_index].name if raw_index < len(self._sites) else None
            )
            matched_glob = self._globs[raw_index if site_rule_name else canonical_index]
            results.append(
                (host, path, site_rule_name, matched_glob.verdict, matched_glob.pattern)
            )
        return results


def apply_url_policy(
    pages: DataFrame, policy: UrlPolicy, url_column: str = "url"
) -> DataFrame:
    """Add each URL's `host`, `path`, site `rule`, `verdict` and the glob `pattern` that determined the verdict.

    If a site rule matches the raw URL, `rule` names it and its verdict applies. Otherwise `rule` is null and the
    canonical URL is matched against the whole policy, so ports and percent-encoding cannot bypass a rule.

    A URL that is null or lacks `://` has an empty host and path, and the canonical form `/`. All rows and
    columns are preserved, except that existing columns with the added names are replaced.
    """
    policy_bc = pages.sparkSession.sparkContext.broadcast(policy)
    return_type = f"struct<{', '.join(f'{name}: string' for name in _VERDICT_COLUMNS)}>"
    verdicts = per_text(
        pages.sparkSession,
        url_column,
        lambda urls: policy_bc.value.judge([*map(decoded, urls)]),
        return_type,
    )
    rows = pages.select(struct(pages["*"]).alias("row"), verdicts.alias("judged"))
    return rows.select(
        col("row").dropFields(*_VERDICT_COLUMNS).alias("row"), "judged"
    ).select("row.*", "judged.*")
