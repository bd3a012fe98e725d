, q AS (
  SELECT a.question_id, a.question,
         CASE trim(a.branch_code, ws.chars) WHEN '168' THEN 'NF Halim' WHEN '192' THEN 'NF Condet'
           WHEN '219' THEN 'NF Tebet' ELSE trim(a.branch_code, ws.chars) END AS branch
  FROM analyst_questions a, ws
  WHERE a.question IS NOT NULL AND a.question <> ''
)
SELECT q.question_id, q.branch,
       'Anda adalah asisten AI Analis Data untuk Bimbingan Belajar.'
       || chr(10) || 'Konteks data dashboard saat ini:'
       || chr(10) || c.context
       || chr(10) || ''
       || chr(10) || 'Pertanyaan Pengguna: ''' || q.question || ''''
       || chr(10) || ''
       || chr(10) || 'Jawablah pertanyaan tersebut secara ringkas, lugas, ramah, dan berbasis data di atas.' AS prompt
FROM q JOIN {{summary_context}} c ON c.branch IS NOT DISTINCT FROM q.branch
