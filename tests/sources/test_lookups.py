from ludomart.sources.lookups import Lookups
from tests.support import to_row_tuples


def test_standard_lookups_have_unique_keys(spark):
    lookups = Lookups.standard(spark)
    platform_by_code = dict(
        to_row_tuples(lookups.platforms, ["platform_code", "platform"])
    )
    assert len(platform_by_code) == lookups.platforms.count() == 72
    assert platform_by_code["XS"] == platform_by_code["Series"]
    assert len(dict(to_row_tuples(lookups.aliases))) == lookups.aliases.count()
