"""Licences of documents, recognised from known sentences and their order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.sources.tables import read_table

# Normalised sentence (lower case, letters and digits only) and its identifier.
SENTENCES = {
    "licensed under the apache license version 2 0": "apache-2.0-notice",
    "licensed under the apache license version 2 0 the license": "apache-2.0-notice",
    "apache license version 2 0 january 2004": "apache-2.0-title",
    "you may not use this file except in compliance with the license": "apache-2.0-compliance",
    "released under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including "
    "without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
    "and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the software": "mit-condition",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0-notice",
    "gnu general public license version 3 29 june 2007": "gpl-3.0-title",
    "gnu general public license version 2 june 1991": "gpl-2.0-title",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation either version 3 of the license or at your option any later "
    "version": "gpl-3-or-later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation either version 2 of the license or at your option any later "
    "version": "gpl-2-or-later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public "
    "license as published by the free software foundation either version 3 of the license or at your option any later "
    "version": "agpl-3-or-later",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public "
    "license as published by the free software foundation either version 2 1 of the license or at your option any later "
    "version": "lgpl-2.1-or-later",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0-notice",
    "licensed under cc by 4 0": "cc-by-4.0-notice",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission": "bsd-endorsement",
    "all rights reserved": "rights-reserved",
}
# Licence and the sentence identifiers that state it, in order.
RULES = [
    ("Apache-2.0", ["apache-2.0-notice"]),
    ("Apache-2.0", ["apache-2.0-compliance"]),
    ("Apache-2.0", ["apache-2.0-title"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("GPL-3.0", ["gpl-3.0-notice"]),
    ("GPL-3.0", ["gpl-3.0-title"]),
    ("GPL-2.0", ["gpl-2.0-title"]),
    ("GPL-3.0-or-later", ["gpl-3-or-later"]),
    ("GPL-2.0-or-later", ["gpl-2-or-later"]),
    ("AGPL-3.0-or-later", ["agpl-3-or-later"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-or-later"]),
    ("MPL-2.0", ["mpl-2.0-notice"]),
    ("ISC", ["isc-grant"]),
    ("Unlicense", ["unlicense-grant"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4.0-notice"]),
    ("CC-BY-4.0", ["cc-by-4.0-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4.0-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("All-Rights-Reserved", ["rights-reserved"]),
]
# A sentence lies between line breaks, stops, colons or semicolons.  Line breaks
# and comment marks may also stand between its words, as in wrapped text.  One of
# more than LONG_WORDS words is unmistakable and may follow anything, such as a title.
LONG_WORDS = 12
START = r"(?<=^[^A-Za-z0-9]{0,20}|[\n.;:!?][^A-Za-z0-9]{1,20}|\n)"
END = r"(?=[^A-Za-z0-9\n]*(?:\n|$)|[^A-Za-z0-9\s]*[.;:!?][^A-Za-z0-9\s]*\s)"
SENTENCE = r"(?i)\b(?:" + "|".join(
    ("" if len(s.split()) > LONG_WORDS else START) + s.replace(" ", "[^A-Za-z0-9]+")
    for s in sorted(SENTENCES, key=len, reverse=True)) + ")" + END
# A text with none of these holds no known sentence and is not searched.
TELLTALE = r"(?i)licen[sc]e|rights|permission|redistribut|unencumbered"


def normalised(sentence: Column) -> Column:
    return F.trim(F.lower(F.regexp_replace(sentence, "[^A-Za-z0-9]+", " ")))


def find_licences(docs: DataFrame) -> DataFrame:
    """Licences stated by every document, one row each.

    Columns: doc_id, sentence_ids (known sentences in text order) and licences
    (those whose rule occurs as an unbroken run of sentence_ids, in rule order,
    each once).  The work is a projection: nothing is shuffled.

    A null or empty text gives empty lists.  Repeated doc_ids give a row each.
    """
    known = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    text = F.coalesce("text", F.lit(""))
    sentences = F.when(text.rlike(TELLTALE), F.regexp_extract_all(text, F.lit(SENTENCE), F.lit(0))).otherwise(
        F.array().cast("array<string>"))
    ids = F.filter(F.transform(sentences, lambda s: F.try_element_at(known, normalised(s))), lambda x: x.isNotNull())
    found = docs.select("doc_id", ids.alias("sentence_ids"))
    # Bars keep one identifier from matching inside another.
    order = F.concat(F.lit("|"), F.array_join("sentence_ids", "|"), F.lit("|"))
    # The three-clause licence begins with all of the two-clause one.
    three = "|".join(dict(RULES)["BSD-3-Clause"])
    rest = F.replace(order, F.lit(f"|{three}|"), F.lit("|"))
    stated = F.array(*[F.when(F.contains(rest if licence == "BSD-2-Clause" else order, F.lit(f"|{'|'.join(rule)}|")), F.lit(licence)) for licence, rule in RULES])
    return found.select("doc_id", "sentence_ids", F.array_distinct(F.array_compact(stated)).alias("licences"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    return find_licences(read_table(spark, base_dir, "documents"))
