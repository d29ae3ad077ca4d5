"""Phone numbers: migration of old 11-digit mobile prefixes to the 10-digit plan."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from qrmart.functions.cells import col

# Old four-digit mobile prefixes and the three-digit prefixes that replaced
# them, per carrier: MobiFone, VinaPhone, Viettel, Vietnamobile, Gmobile.
OLD_TO_NEW_PREFIX: dict[str, str] = {
    # MobiFone
    "0120": "070", "0121": "079", "0122": "077", "0126": "076", "0128": "078",
    # VinaPhone
    "0123": "083", "0124": "084", "0125": "085", "0127": "081", "0129": "082",
    # Viettel
    "0162": "032", "0163": "033", "0164": "034", "0165": "035",
    "0166": "036", "0167": "037", "0168": "038", "0169": "039",
    # Vietnamobile
    "0186": "056", "0188": "058",
    # Gmobile
    "0199": "059",
}


def _prefix_map() -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(OLD_TO_NEW_PREFIX.items())])


def migrate_phone(c: str | Column) -> Column:
    """Replace an old four-digit prefix by its new three-digit one.

    Other phones are returned unchanged and NULL stays NULL; the length is
    not checked, so `0120` alone becomes `070`.
    """
    c = col(c)
    new_prefix = F.try_element_at(_prefix_map(), F.substring(c, 1, 4))
    return F.when(new_prefix.isNotNull(), F.concat(new_prefix, F.substring(c, 5, 1 << 30))).otherwise(c)


def normalise_phone(c: str | Column) -> Column:
    """Country code `+84` becomes `0`, then the old prefix is migrated."""
    c = col(c)
    local = F.when(c.startswith("+84"), F.concat(F.lit("0"), F.substring(c, 4, 1 << 30))).otherwise(c)
    return migrate_phone(local)
