"""Licences recognized by the scanner, with their SPDX identifiers, notice phrases and reuse terms."""

from enum import IntEnum
from typing import NamedTuple


class Terms(IntEnum):
    """Licence categories, ordered from least to most restrictive. Unknown licences rank as fairly restrictive."""

    UNSTATED = 0
    PUBLIC_DOMAIN = 1
    PERMISSIVE = 2
    WEAK_COPYLEFT = 3
    COPYLEFT = 4
    UNKNOWN = 5
    NO_DERIVATIVES = 6
    NON_COMMERCIAL = 7
    RESERVED = 8


class License(NamedTuple):
    """A licence, or several versions of one with the same terms. Phrases match on words only, ignoring ASCII case."""

    label: str
    terms: Terms
    identifiers: tuple[str, ...] = ()
    phrases: tuple[str, ...] = ()


UNKNOWN = License("unknown", Terms.UNKNOWN)
SPDX_TAG = "SPDX-License-Identifier"

# The SPDX exceptions that let other works link to a copyleft one without taking on its licence.
LINKING_EXCEPTIONS = (
    "Autoconf-exception-3.0",
    "Bison-exception-2.2",
    "Classpath-exception-2.0",
    "Font-exception-2.0",
    "GCC-exception-3.1",
    "Linux-syscall-note",
    "LLVM-exception",
    "OCaml-LGPL-linking-exception",
)


def _build_gnu_licenses(
    acronym: str, name: str, terms: Terms, *versions: str
) -> list[License]:
    """Build an unversioned entry for a GNU licence, plus one entry per version."""
    licenses = [
        License(
            acronym.lower(),
            terms,
            (),
            (name, f"under the {acronym}", f"under the GNU {acronym}"),
        )
    ]
    for version in versions:
        short_version = version.removesuffix(".0")
        identifiers = tuple(
            f"{acronym}-{version}{suffix}" for suffix in ("", "-only", "-or-later")
        )
        titles = (
            name,
            f"{name} as published by the Free Software Foundation, either",
            acronym,
        )
        phrases = [
            f"{title} {prefix}{short_version}"
            for title in titles
            for prefix in ("version ", "v")
        ]
        phrases += [f"{acronym}v{short_version}", f"{acronym}-{version}"]
        licenses.append(
            License(
                f"{acronym.lower()}-{short_version}", terms, identifiers, tuple(phrases)
            )
        )
    return licenses


def _build_cc_license(code: str, terms: Terms, *names: str) -> License:
    identifiers = tuple(
        f"CC-{code}-{version}" for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
    )
    # Require a version for CC BY, since a bare "cc by" is just as likely to refer to an email.
    short_phrases = identifiers if code == "BY" else [f"CC {code}"]
    return License(
        f"cc-{code.lower()}",
        terms,
        identifiers,
        (*short_phrases, *(f"Creative Commons {name}" for name in names)),
    )


LICENSES = (
    License(
        "public-domain",
        Terms.PUBLIC_DOMAIN,
        (),
        ("released into the public domain", "dedicated to the public domain"),
    ),
    License(
        "cc0",
        Terms.PUBLIC_DOMAIN,
        ("CC0-1.0",),
        ("CC0 1.0", "under CC0", "Creative Commons Zero"),
    ),
    License(
        "unlicense",
        Terms.PUBLIC_DOMAIN,
        ("Unlicense",),
        ("under the Unlicense", "unencumbered software"),
    ),
    License(
        "mit",
        Terms.PERMISSIVE,
        ("MIT", "MIT-0"),
        (
            "under the MIT license",
            "MIT license",
            "MIT licensed",
            "Permission is hereby granted, free of charge",
        ),
    ),
    License(
        "apache-2",
        Terms.PERMISSIVE,
        ("Apache-2.0",),
        (
            "Apache License, Version 2",
            "Apache License 2.0",
            "Apache-2.0 license",
            "apache.org/licenses/LICENSE-2.0",
        ),
    ),
    License(
        "bsd",
        Terms.PERMISSIVE,
        ("0BSD",),
        ("BSD license", "Redistribution and use in source and binary forms"),
    ),
    License(
        "bsd-2-clause",
        Terms.PERMISSIVE,
        ("BSD-2-Clause",),
        ("BSD 2-Clause", "2-clause BSD license"),
    ),
    License(
        "bsd-3-clause",
        Terms.PERMISSIVE,
        ("BSD-3-Clause",),
        ("BSD 3-Clause", "3-clause BSD license"),
    ),
    License("isc", Terms.PERMISSIVE, ("ISC",), ("ISC license",)),
    License("zlib", Terms.PERMISSIVE, ("Zlib",), ("zlib license",)),
    License("bsl-1", Terms.PERMISSIVE, ("BSL-1.0",), ("Boost Software License",)),
    License(
        "mpl",
        Terms.WEAK_COPYLEFT,
        ("MPL-1.1", "MPL-2.0"),
        ("Mozilla Public License", "MPL-2.0"),
    ),
    License(
        "epl",
        Terms.WEAK_COPYLEFT,
        ("EPL-1.0", "EPL-2.0"),
        ("Eclipse Public License", "EPL-2.0"),
    ),
    *_build_gnu_licenses(
        "LGPL",
        "GNU Lesser General Public License",
        Terms.WEAK_COPYLEFT,
        "2.0",
        "2.1",
        "3.0",
    ),
    *_build_gnu_licenses(
        "GPL", "GNU General Public License", Terms.COPYLEFT, "2.0", "3.0"
    ),
    *_build_gnu_licenses(
        "AGPL", "GNU Affero General Public License", Terms.COPYLEFT, "3.0"
    ),
    *_build_gnu_licenses(
        "GFDL", "GNU Free Documentation License", Terms.COPYLEFT, "1.2", "1.3"
    ),
    License("odbl", Terms.COPYLEFT, ("ODbL-1.0",), ("Open Database License",)),
    _build_cc_license("BY", Terms.PERMISSIVE, "Attribution"),
    _build_cc_license(
        "BY-SA", Terms.COPYLEFT, "Attribution-ShareAlike", "Attribution-Share Alike"
    ),
    _build_cc_license(
        "BY-ND",
        Terms.NO_DERIVATIVES,
        "Attribution-NoDerivatives",
        "Attribution-NoDerivs",
    ),
    _build_cc_license(
        "BY-NC",
        Terms.NON_COMMERCIAL,
        "Attribution-NonCommercial",
        "Attribution-Non-Commercial",
    ),
    _build_cc_license(
        "BY-NC-SA", Terms.NON_COMMERCIAL, "Attribution-NonCommercial-ShareAlike"
    ),
    _build_cc_license(
        "BY-NC-ND", Terms.NON_COMMERCIAL, "Attribution-NonCommercial-NoDerivatives"
    ),
    License("all-rights-reserved", Terms.RESERVED, (), ("All rights reserved",)),
)
