SELECT branch,
       'Anda adalah seorang Management Consultant & Chief Data Officer senior untuk lembaga bimbingan belajar.'
       || chr(10) || 'Berdasarkan data operasional & keuangan terbaru berikut:'
       || chr(10) || context
       || chr(10) || ''
       || chr(10) || 'Tuliskan laporan analisis eksekutif yang tajam, profesional, dan siap dipresentasikan kepada direksi:'
       || chr(10) || '1. Executive Summary & Evaluasi Kinerja'
       || chr(10) || '2. Analisis Risiko & Piutang Tagihan'
       || chr(10) || '3. Peluang Ekspansi & Marketing'
       || chr(10) || '4. 3 Langkah Strategis Prioritas (Actionable Steps)' AS prompt
FROM {{summary_context}}
