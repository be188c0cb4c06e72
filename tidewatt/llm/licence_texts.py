"""Reference texts used to train the licence classifier and confirm its predictions."""

# Common short notices for each licence family, plus opening or distinctive clauses from its full text.
TEMPLATES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "BSD": (
        "Distributed under the BSD License.",
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
        "International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 2.",
        "Released under the GNU GPL.",
        "SPDX-License-Identifier: GPL-2.0-only",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version.",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation.",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction.',
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "Dedicated to the public domain under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the "
        "publisher.",
    ),
}

# Alternative prefixes for short licence notices.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "Published under the terms of",
    "This work is licensed under",
    "This project is released under",
)

# Synthetic examples of the unknown class: licences outside the listed families, and licence-like prose.
HARD_NEGATIVES = (
    "Licensed under the Eclipse Public License, version 2.0.",
    "Licensed under the Artistic License, version 2.0.",
    "Licensed under the Open Government Licence, version 3.",
    "Licensed under the European Union Public License.",
    "Licensed under the GNU Free Documentation License, version 1.3.",
    "Distributed under the Boost Software License, Version 1.0.",
    "Released under the zlib License.",
    "SPDX-License-Identifier: EPL-2.0",
    "This work is licensed under a custom agreement with the publisher.",
    "The restaurant is licensed under the local liquor act.",
    "The prisoner was released under the terms of an international agreement.",
    "You may not fish here without a license.",
    "They studied at MIT and later wrote free software.",
    "The Apache helicopter was shown to the general public.",
    "The Apache server and the Mozilla browser were released as version 2.0.",
    "All seats are reserved, and all rights of way stay open.",
    "All human beings are born free and equal in dignity and rights.",
    "The gnu is a large antelope.",
    "Creative work on the commons needs attribution.",
    "Send a copy by mail and cc the publisher by 4.",
    "Permission was granted to use the public library free of charge.",
    "The source code and binary forms of this program are in the following files.",
    "The domain is open to the public, subject to the following conditions.",
    "Version 3 of the program runs on BSD and was published by the foundation.",
)

# Words that carry no licence signal on their own.
STOP_WORDS = frozenset(
    "a all an and any are as at be by can either for from in into is it may no not of on one or that the "
    "this to v via was with you your".split()
)
