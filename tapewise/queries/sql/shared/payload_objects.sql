-- Each message as text, and the strict JSON object that it starts with. The first pattern swaps ill-formed UTF-8
-- for U+FFFD; the second is the JSON grammar, unrolled for values that are nested two levels deep.
SELECT * EXCLUDE (msg_value),
       coalesce(try(decode(msg_value)), decode(unhex(regexp_replace(
           hex(msg_value) || 'FF',
           '((?:[0-7].|(?:C[2-9A-F]|D.)<tail>|<three><tail>|<four><tail><tail>)*)(?:<four><tail>?|<three>|..)'
               .replace('<three>', '(?:E0[AB].|ED[89].|E[1-9A-CEF]<tail>)')
               .replace('<four>', '(?:F0[9AB].|F48.|F[1-3]<tail>)')
               .replace('<tail>', '(?:[89AB].)'),
           '\1EFBFBD', 'g')))[:-2]) AS payload,
       nullif(regexp_extract(
           payload,
           '^_\{_(?:<string>_:_<value>_(?:,_<string>_:_<value>_)*)?\}'
               .replace('<value>', '(?:<scalar>|\[_(?:@_(?:,_@_)*)?\]|\{_(?:<string>_:_@_(?:,_<string>_:_@_)*)?\})')
               .replace('@', '(?:<scalar>|\[_(?:#_(?:,_#_)*)?\]|\{_(?:<string>_:_#_(?:,_<string>_:_#_)*)?\})')
               .replace('#', '<scalar>')
               .replace('<scalar>', '(?:<string>|-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|true|false|null)')
               .replace('<string>', '"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[[:xdigit:]]{4})*"')
               .replace('_', '[ \t\r\n]*')), '') AS object
FROM (
    SELECT 'ticks' AS topic, * FROM tick_messages
    UNION ALL BY NAME
    SELECT 'trends' AS topic, * FROM trend_messages
)
