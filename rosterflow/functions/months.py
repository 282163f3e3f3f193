"""Month arithmetic.

A *month index* counts months from January of year 0, so that consecutive months differ by one.
A *month mask* is a bitmask of months within a report's window: bit N-1 represents the Nth month.
"""

from rosterflow.schemas import WINDOW_MONTHS

FULL_WINDOW_MASK = (1 << WINDOW_MONTHS) - 1


def month_index(date: str) -> str:
    """Convert a date to its month index."""
    return f"(year({date}) * 12 + month({date}) - 1)"


def month_start(index: str) -> str:
    """Convert a month index to the first day of that month."""
    return f"make_date(int(({index}) div 12), ({index}) % 12 + 1, 1)"


def format_year_month(date: str) -> str:
    """Format a date as a YYYYMM string."""
    return f"lpad(string(year({date}) * 100 + month({date})), 6, '0')"


def parse_year_month(expr: str) -> str:
    """Parse a strict YYYYMM string to the first day of the month, or null if it is malformed."""
    first_day = f"make_date(int(left({expr}, 4)), int(right({expr}, 2)), 1)"
    return rf"CASE WHEN {expr} RLIKE r'^\d{{4}}(0[1-9]|1[0-2])\z' THEN {first_day} END"


def eligible_mask(flags: str = "enrollflags") -> str:
    """Build a mask of the months whose flag is greater than 0."""
    return (
        "("
        + " | ".join(
            f"IF({flags}[{bit}] > 0, {1 << bit}, 0)" for bit in range(WINDOW_MONTHS)
        )
        + ")"
    )


def shift_mask(mask: str, month_offset: str) -> str:
    """Align another window's mask to this window, given that it starts ``month_offset`` months later (-11 to 11)."""
    return f"(shiftright(shiftleft({mask}, {WINDOW_MONTHS} + {month_offset}), {WINDOW_MONTHS}) & {FULL_WINDOW_MASK})"


def last_offset(mask: str) -> str:
    """Return the zero-based window offset of the last month in a non-empty mask."""
    return f"(length(bin({mask})) - 1)"


def first_offset(mask: str) -> str:
    """Return the zero-based window offset of the first month in a non-empty mask."""
    return f"bit_count(({mask} & -{mask}) - 1)"
