"""Golden feed lines for the parser and counting rules.

All records are made up for the tests: six valid posts exercising the
parsing rules, then a notice and a truncated line.
"""

GOLDEN = [
    '{"created_at":"Mon Jan 01 00:00:00 +0000 2024","id":1,"text":"Hello hello, HELLO #AI @bob","user":{"id":10},"lang":"en","entities":{"hashtags":[{"text":"AI"},{"text":"ai"},{"text":"AI"},{"text":""}]},"coordinates":{"coordinates":[-80.125,43.5]},"favorite_count":7}',
    '{"created_at":"Mon Jan 01 00:00:30 +0000 2024","id":2,"text":"RT @ann: Hello","user":{"id":11},"lang":"en","retweeted_status":{"id":1,"favorite_count":9,"user":{"id":10}},"entities":{"hashtags":[]},"coordinates":null,"place":{"bounding_box":{"coordinates":[[[-80.25,43],[-80.25,44],[-80,44],[-80,43]]]}}}',
    '{"created_at":"Mon Jan 01 00:00:59 +0000 2024","id":3,"text":"(@x)\\ta@b\\n#","user":{"id":12},"lang":"fr","retweeted_status":null,"coordinates":{"coordinates":[2.25,48.75]},"place":{"bounding_box":{"coordinates":[[[0,0],[0,2],[2,2],[2,0]]]}}}',
    '{"created_at":"Mon Jan 01 00:01:00 +0000 2024","id":4,"text":"hello","user":{"id":10},"lang":"en","entities":{"hashtags":[{"text":"Spark"}]},"place":{"bounding_box":{"coordinates":[[[10,20],[10,22],[12,22],[12,20],[10,20]]]}}}',
    '{"created_at":"Mon Jan 01 00:01:10 +0000 2024","id":"5","text":" ","user":{"id":13},"place":{"bounding_box":{"coordinates":[[]]}},"favorite_count":null}',
    '{"created_at":"Mon Jan 01 00:01:20 +0000 2024","id":9007199254740993,"text":"Été #only_in_text","user":{"id":14},"lang":"fr","coordinates":{"coordinates":[1]},"place":null}',
    '{"notice":{"dropped":5}}',
    '{"created_at":',
]
