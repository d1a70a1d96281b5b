"""Sentences by which works declare their licence, and sentences that only sound alike."""

#: Usual notices of each licence family.
NOTICES = {
    "MIT": [
        "Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License.",
        "This software is distributed under the Apache License 2.0.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        "Released under the GNU GPL, version 2 or later.",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.", "This code is licensed under the BSD license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC0": [
        "Released under CC0 1.0 Universal.", "To the extent possible under law, the author has waived all copyright and "
        "related rights to this work, which is in the public domain.",
    ],
    "reserved": [
        "All rights reserved.", "Copyright 2020 Example Press. All rights reserved.",
        "No part of this publication may be reproduced without prior written permission of the publisher.",
    ],
}

#: Names that notices call each licence by, short identifiers included.
NAMES = {
    "MIT": ["MIT License", "MIT Licence", "License-Identifier: MIT"],
    "Apache": ["Apache License", "Apache Licence", "Apache Software License", "License-Identifier: Apache"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL", "License-Identifier: GPL"],
    "LGPL": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL"],
    "BSD": ["BSD License", "BSD Licence", "BSD 3-Clause", "BSD-style license", "License-Identifier: BSD"],
    "MPL": ["Mozilla Public License", "MPL"],
    "CC-BY": ["CC BY", "Creative Commons Attribution"],
    "CC-BY-SA": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "CC-BY-NC": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "CC0": ["CC0", "Creative Commons Zero"],
}

#: Sentences with the same words that declare no licence of a known family.
OTHERS = [
    "She renewed her driving licence at the office in town.", "The pub lost its license after the fire.",
    "A fishing licence costs ten pounds a year.", "The court discussed copyright law for two days.",
    "He asked for permission to leave the room.", "The warranty covers parts and labour for two years.",
    "They rented the hall under a license from the council.", "The general public was invited to the software fair.",
    "Choose a license before you publish your work.", "The foundation gave free books to the public library.",
    "A licence to print money, the critics called it.", "Taxi drivers must be licensed by the city.",
    "This work is under construction until the version is released.", "The rights of workers were reserved for debate.",
    "The licensed premises close at midnight.", "Attribution of the painting to the master is uncertain.",
    "Distributed under our own commercial licence agreement.", "See the licence file for the terms.",
    "Licensed under the terms agreed with the seller.", "Released under the name of her late husband.",
    "The book compares the GPL with the Apache License.", "A lawyer explained how the MIT License differs from the GPL.",
]

#: Sentences that only speak of a licence by its name.
MENTIONS = [
    "The {} dates from the eighties and people still argue about it.", "The {} was written long ago at a university.",
    "Many developers prefer the {} because it covers patents.", "Some companies avoid the {} and its duties.",
    "A new version of the {} took years to draft.", "What does the {} allow, and what does it forbid?",
    "Why was the {} changed, and by whom?", "Museums like the {} for photographs of old paintings.",
    "Critics say that the {} is too weak.", "In her talk she described the history of the {}.",
    "He asked if the {} was valid in court.", "Teachers explained whether the {} covers pictures.",
    "Two speakers compared the {} with older ones.", "We discussed the {} and the duties that it brings.",
    "She read a long article about the {} and its authors.", "The survey counted how often the {} is chosen.",
]
