SELECT DISTINCT msg_id, received_at,
       concat(trim(sender_name, ' '), trim(sender_box, ' ')) AS sender,
       coalesce(array_to_string(
           [concat('"', r.display_name, '"<', r.box, '>') FOR r IN receivers IF r IS NOT NULL], ';'), '') AS receiver,
       coalesce(array_to_string(
           [replace(replace(c, '&nbsp;&lt;', '<'), '&gt;', '>') FOR c IN mail_messages.copy_to IF c IS NOT NULL], ';'
       ), '') AS copy_to,
       title, body,
       coalesce(array_to_string([replace(a, chr(160), ' ') FOR a IN attachments IF a IS NOT NULL], ';'), '')
           AS attach_filenames
FROM mail_messages
WHERE received_at > TIMESTAMP '2024-01-01'
