SELECT DISTINCT platform_code, platform, platform_family FROM $silver
