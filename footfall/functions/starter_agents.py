"""Default rules for classifying user agent strings when neither a rule table nor a parser is provided.

The rules cover common browsers and operating systems. Anything else is inferred from the usual user agent format,
``product/version (platform) product/version``: the browser is the last product, and the operating system is the
platform token that has a version.

The module has no package imports and is pickled by value with each task.
"""

import re
import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Families and the tokens that identify them. Most user agents also list the families they are based on, so order
# matters: the first match wins.
BOT_PATTERN = r"(?i)bot\b|crawl|spider|monitor|fetch|headless|^(?:curl|wget|python|java|go-http|okhttp)"
BROWSER_PATTERNS = {
    "Robot": BOT_PATTERN,
    "Edge": r"Edg(?:e|A|iOS)?/",
    "Opera": r"OPR/|Opera",
    "Samsung Internet": r"SamsungBrowser/",
    "Firefox": r"Firefox/|FxiOS/",
    "Chrome": r"Chrome/|CriOS/",
    "Internet Explorer": r"MSIE |Trident/",
    "Safari": r"Safari/|Mobile/\d+[A-Z]",
}
OS_PATTERNS = {
    "Windows Phone": r"Windows Phone",
    "Windows": r"Windows",
    "Android": r"Android",
    "iOS": r"iPhone|iPad|iPod",
    "Chrome OS": r"CrOS",
    "macOS": r"Macintosh|Mac OS X",
    "Linux": r"Linux|X11",
}
PHONE_PATTERN = r"(?i)mobile|phone|handset|handheld|ipod|opera mini"
TABLET_PATTERN = r"(?i)tablet|slate|ipad|kindle"

NAME = r"[^\W\d_](?:[^\W\d_]|['-]){0,30}"
PRODUCT_PATTERN = rf"(?:^| )({NAME})/\d"
PLATFORM_PATTERN = rf"[(;] ?({NAME}(?: {NAME})?) \d"


def starter_classes(agent: str) -> tuple[str, str, bool]:
    """Return the browser family, operating system family and mobile flag. Tablets and bots are not mobile."""
    browser = (
        _first_match(BROWSER_PATTERNS, agent)
        or [None, *re.findall(PRODUCT_PATTERN, agent)][-1]
    )
    os_family = (
        _first_match(OS_PATTERNS, agent)
        or [*re.findall(PLATFORM_PATTERN, agent), None][0]
    )
    is_mobile = (
        browser != "Robot"
        and bool(re.search(PHONE_PATTERN, agent))
        and not re.search(TABLET_PATTERN, agent)
    )
    return browser or "Other", os_family or "Other", is_mobile


def _first_match(rules: dict[str, str], agent: str) -> str | None:
    return next(
        (family for family, pattern in rules.items() if re.search(pattern, agent)), None
    )
