"""Standard licence notices used to identify a file's licence."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A licence notice. ``text`` is fuzzy-matched, but all ``key_phrases`` must appear verbatim."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


def _build_gnu_notice(label: str, name: str) -> Notice:
    text = (
        f"you can redistribute it and/or modify it under the terms of the {name} "
        "as published by the Free Software Foundation"
    )
    return Notice(label, text, (name,))


def _build_creative_commons_notices(abbreviation: str, name: str) -> list[Notice]:
    """Build notices for the short and long forms of a Creative Commons licence name.

    Key phrases include the version because some licence names are prefixes of others.
    """
    forms = (f"CC {abbreviation}", f"Creative Commons {name}")
    key_phrases = [
        f"{form} {version}" for form in forms for version in ("2.0", "3.0", "4.0")
    ]
    return [
        Notice(f"cc-{abbreviation.lower()}", f"licensed under {phrase}", (phrase,))
        for phrase in key_phrases
    ]


# Opening or characteristic sentences of widely used licences.
NOTICES = (
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("permission is hereby granted", "without restriction"),
    ),
    Notice(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License",
        ("apache", "in compliance with"),
    ),
    _build_gnu_notice("gpl", "GNU General Public License"),
    _build_gnu_notice("lgpl", "GNU Lesser General Public License"),
    _build_gnu_notice("agpl", "GNU Affero General Public License"),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("redistribution and use", "are permitted"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Notice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license",),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    Notice("cc0", "CC0 1.0 Universal", ("cc0 1.0",)),
    *_build_creative_commons_notices("BY", "Attribution"),
    *_build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    *_build_creative_commons_notices("BY-ND", "Attribution-NoDerivatives"),
    *_build_creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
    *_build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    Notice("all-rights-reserved", "All rights reserved", ("all rights reserved",)),
)
