"""Regular expressions for the free-text fields of scraped infoboxes.

Every pattern is written for Java regex and is used with the ``(?U)`` flag
(Unicode ``\\s`` and ``\\d``) and the ``(?d)`` flag (only ``\\n`` ends a line
for ``.``), so that white space such as a no-break space is white space.
"""

# Flag prefixes: Unicode classes and Unix lines; the case-insensitive variant.
FLAGS = "(?Ud)"
FLAGS_NOCASE = "(?iUd)"

# Film id inside a link: 'tt' and exactly seven ASCII digits.
IMDB_ID = r"tt[0-9]{7}"
# A link whose id has eight or more digits.
LONG_IMDB_ID = r"tt[0-9]{8,}"

# Money range: from the first '$' to the last hyphen, en dash or em dash that
# is not followed by a lowercase letter.
MONEY_RANGE = r"\$.*[-—–](?![a-z])"
# Footnote mark such as '[3]' with the white space after it.
CITATION = r"\[\d+\]\s*"
# Money form A: '$21.4 million', '$1.5 billion', '$4 millon'.
MONEY_SCALED = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
# Money form B: '$3,000,000' or '$1.234.567', not followed by ' million'.
MONEY_GROUPED = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"

# Both money forms in one pattern, A first: group 1 is the scaled number,
# group 2 the scale letter (m or b), group 3 the grouped number.
MONEY_PARTS = (
    FLAGS_NOCASE
    + r"\$\s*(\d+\.?\d*)\s*([mb])illi?on"
    + "|"
    + r"\$\s*(\d{1,3}(?:[,.]\d{3})+)(?!\s[mb]illion)"
)

# Audit forms for box office text (matched anywhere, ignoring case).
BOX_OFFICE_FORM_ONE = r"\$\d+\.?\d*\s*[mb]illion"
BOX_OFFICE_FORM_TWO = r"\$\d{1,3}(?:,\d{3})+"

# Full English month names, January to December.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
_MONTH = "(?:" + "|".join(MONTH_NAMES) + ")"
# Release date forms, tried left to right at each position.
DATE_MONTH_DAY_YEAR = _MONTH + r"\s[123]\d,\s\d{4}"
DATE_NUMERIC = r"\d{4}.[01]\d.[123]\d"
DATE_MONTH_YEAR = _MONTH + r"\s\d{4}"
DATE_YEAR = r"\d{4}"
DATE_FORMS = [DATE_MONTH_DAY_YEAR, DATE_NUMERIC, DATE_MONTH_YEAR, DATE_YEAR]

# Running time: hours and optional minutes, or minutes alone.
DURATION = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"
# Audit forms for running time text (ignoring case), loosest last.
DURATION_EXACT_MINUTES = r"^\d*\s*minutes$"
DURATION_STARTS_M = r"^\d*\s*m"
DURATION_HAS_M = r"\d*\s*m"
