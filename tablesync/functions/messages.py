"""Report codes and the success message of a sync run."""

from __future__ import annotations

# Return codes and reasons of a sync run, in the order the checks run.
OK = (0, "ok")
NO_KEY = (-1, "no_key")
COMPOSITE_ID = (-1, "composite_id")
COMPARE_FAILED = (-2, "compare_failed")
TOO_MANY_DELETES = (-2, "too_many_deletes")
APPLY_FAILED = (-3, "apply_failed")
BAD_KEY = (-3, "bad_key")
DUPLICATE_ROWS = (-3, "duplicate_rows")
EMPTY_SOURCE = (-4, "empty_source")

CR = "\r"


def success_message(deletes: int, inserts: int, updates: int) -> str:
    """The success message: deleted, inserted and updated counts, in that order.

    Each part is two spaces, a label, the count, a space and a carriage return.
    """
    return (
        f"  Rows deleted:{deletes} {CR}"
        f"  Rows inserted:{inserts} {CR}"
        f"  Rows updated:{updates} {CR}"
    )


def repeat_note(repeated_payloads: int) -> str:
    """Addition to a keyless success message when the destination repeats content."""
    return f"  Destination payloads repeated:{repeated_payloads} {CR}"
